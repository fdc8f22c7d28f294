-- The bands of the index: lowest and highest concentration, lowest and highest index.
SELECT low::DOUBLE AS low, high::DOUBLE AS high, bottom, top
FROM (VALUES
    (0, 12, 0, 50), (12.1, 35.4, 51, 100), (35.5, 55.4, 101, 150), (55.5, 150.4, 151, 200),
    (150.5, 250.4, 201, 300), (250.5, 350.4, 301, 400), (350.5, 500.4, 401, 500)
) bands(low, high, bottom, top)
