-- The index of the enclosing row's concentration, as a scalar.
SELECT coalesce(
    max(round_even((top - bottom) / (high - low) * (concentration - low) + bottom, 0))
        FILTER (concentration BETWEEN low AND high),
    CASE WHEN concentration > 500.4 THEN 500 WHEN concentration IS NOT NULL THEN 0 END
)::INT
FROM ${pm25_bands}
