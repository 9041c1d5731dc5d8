-- Each space-separated word capitalised, the rest lower case.
SELECT Item_Identifier, Outlet_Identifier, Item_Type, array_to_string(list_transform(string_split(lower(Item_Type), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS type_initcap FROM outlet_products
