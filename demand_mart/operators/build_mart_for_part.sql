-- Mart rows of the part with most SY records in its biggest plant.
, pick AS (
    SELECT plant, part_no FROM records WHERE run_type = 'SY'
    GROUP BY plant, part_no ORDER BY count(*) DESC, plant, part_no LIMIT 1
)
SELECT m.* FROM mart m JOIN pick p ON m.plant = p.plant AND m.part_no = p.part_no
