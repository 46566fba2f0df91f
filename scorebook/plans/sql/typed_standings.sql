-- The current standings with their figures as numbers.
-- uses: current_standings
SELECT * REPLACE (
    points_for::DOUBLE AS points_for,
    points_against::DOUBLE AS points_against,
    percentage::DOUBLE AS percentage
)
FROM current_standings
