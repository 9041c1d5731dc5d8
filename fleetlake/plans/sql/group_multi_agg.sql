-- Total and mean list price per item type and outlet size.
SELECT Item_Type, Outlet_Size, CAST(SUM(CAST(Item_MRP AS DECIMAL(38,6))) AS DOUBLE) AS total_mrp, CAST(SUM(CAST(Item_MRP AS DECIMAL(38,6))) AS DOUBLE) / COUNT(Item_MRP) AS avg_mrp FROM outlet_products GROUP BY Item_Type, Outlet_Size
