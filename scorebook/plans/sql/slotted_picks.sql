-- The picks whose place in the draft is fully known.
-- uses: current_draft
SELECT * FROM current_draft WHERE round IS NOT NULL
