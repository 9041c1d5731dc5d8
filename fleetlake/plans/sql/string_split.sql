-- Outlet type split at single spaces.
SELECT Item_Identifier, Outlet_Identifier, string_split(Outlet_Type, ' ') AS type_words FROM outlet_products
