-- Mean list price per item type.
SELECT Item_Type, CAST(SUM(CAST(Item_MRP AS DECIMAL(38,6))) AS DOUBLE) / COUNT(Item_MRP) AS avg_mrp FROM outlet_products GROUP BY Item_Type
