-- shared: current_records, factory_calendar_rows
-- Mart plants without a current stock-take.
SELECT DISTINCT m.plant, EXISTS (SELECT 1 FROM inventory_years i WHERE i.plant = m.plant) AS expired_only
FROM mart m WHERE m.plant NOT IN (SELECT plant FROM current_inv)
