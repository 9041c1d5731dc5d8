-- Item type in lower and upper case.
SELECT Item_Identifier, Outlet_Identifier, Item_Type, lower(Item_Type) AS lower_type, upper(Item_Type) AS upper_type FROM outlet_products
