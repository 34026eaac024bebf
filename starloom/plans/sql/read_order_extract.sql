-- Typed valid lines of the extract.
SELECT * FROM valid_lines
