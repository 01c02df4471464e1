WITH old AS {{stored_cells}}, new AS MATERIALIZED {{hotel_of_files}}
SELECT new.*, CASE WHEN old.date_key IS NULL THEN 'inserted'
                   WHEN old.travellers IS DISTINCT FROM new.travellers
                     OR old.overnight_stays IS DISTINCT FROM new.overnight_stays THEN 'updated'
                   ELSE 'unchanged' END AS action
FROM new LEFT JOIN old USING (date_key, region_key, market_key)
UNION ALL SELECT *, 'kept' FROM old ANTI JOIN new USING (date_key, region_key, market_key)
