-- The ten rows with the highest sales.
SELECT CAST(row_number() OVER (ORDER BY Item_Outlet_Sales DESC NULLS LAST, Item_Identifier, Outlet_Identifier) AS INTEGER) AS pos, Item_Identifier, Outlet_Identifier, Item_Outlet_Sales FROM outlet_products ORDER BY pos LIMIT 10
