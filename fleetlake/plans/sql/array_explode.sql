-- One row per word of the outlet type.
SELECT Item_Identifier, Outlet_Identifier, CAST(generate_subscripts(string_split(Outlet_Type, ' '), 1) - 1 AS INTEGER) AS idx, unnest(string_split(Outlet_Type, ' ')) AS word FROM outlet_products
