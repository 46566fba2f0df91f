-- Each league's first five rows of the draft-slot report.
-- uses: points_by_draft_slot
SELECT
    league_key,
    row_number() OVER (PARTITION BY league_key ORDER BY round, pick, week)::INTEGER AS row_no,
    round, pick, week, points, player_name
FROM points_by_draft_slot
QUALIFY row_no <= 5
