-- Two item tables stacked by column name.
SELECT Item_Identifier AS id, Item_Type AS name FROM outlet_products WHERE Outlet_Identifier = 'OUT-A01' UNION ALL SELECT Item_Identifier, Item_Type FROM outlet_products WHERE Outlet_Identifier = 'OUT-A02'
