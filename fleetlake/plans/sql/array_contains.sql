-- Whether the outlet type has the word Type1.
SELECT Item_Identifier, Outlet_Identifier, Outlet_Type, list_contains(string_split(Outlet_Type, ' '), 'Type1') AS type1_flag FROM outlet_products
