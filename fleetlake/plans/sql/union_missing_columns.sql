-- Two item tables stacked by name, missing columns NULL.
SELECT Item_Identifier AS id, Item_Type AS name, CAST(NULL AS VARCHAR) AS size FROM outlet_products WHERE Outlet_Identifier = 'OUT-A01' UNION ALL SELECT Item_Identifier, NULL, Outlet_Size FROM outlet_products WHERE Outlet_Identifier = 'OUT-A02'
