-- Fat labels outside Low Fat and Regular, with row counts.
SELECT Item_Fat_Content AS value, CAST(count(*) AS BIGINT) AS failures FROM outlet_products WHERE Item_Fat_Content NOT IN ('Low Fat', 'Regular') GROUP BY Item_Fat_Content
