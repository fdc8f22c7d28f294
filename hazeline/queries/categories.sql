-- The health categories, each from above one index up to another.
SELECT * FROM (VALUES
    (1, -1e308, 50e0, 'Good', '#00e400'),
    (2, 50, 100, 'Moderate', '#ffff00'),
    (3, 100, 150, 'Unhealthy for Sensitive Groups', '#ff7e00'),
    (4, 150, 200, 'Unhealthy', '#ff0000'),
    (5, 200, 300, 'Very Unhealthy', '#8f3f97'),
    (6, 300, 1e308, 'Hazardous', '#7e0023')
) categories(category_no, above, up_to, category, color)
