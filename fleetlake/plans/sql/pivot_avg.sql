-- Mean list price per item type, a column per outlet size.
SELECT Item_Type, CAST(SUM(CAST(Item_MRP AS DECIMAL(38,6))) FILTER (WHERE Outlet_Size = 'High') AS DOUBLE) / COUNT(Item_MRP) FILTER (WHERE Outlet_Size = 'High') AS High, CAST(SUM(CAST(Item_MRP AS DECIMAL(38,6))) FILTER (WHERE Outlet_Size = 'Medium') AS DOUBLE) / COUNT(Item_MRP) FILTER (WHERE Outlet_Size = 'Medium') AS Medium, CAST(SUM(CAST(Item_MRP AS DECIMAL(38,6))) FILTER (WHERE Outlet_Size = 'Small') AS DOUBLE) / COUNT(Item_MRP) FILTER (WHERE Outlet_Size = 'Small') AS Small FROM outlet_products GROUP BY Item_Type
