-- Two item tables stacked by position, the second with swapped columns.
SELECT Item_Identifier AS id, Item_Type AS name FROM outlet_products WHERE Outlet_Identifier = 'OUT-A01' UNION ALL SELECT Item_Type, Item_Identifier FROM outlet_products WHERE Outlet_Identifier = 'OUT-A02'
