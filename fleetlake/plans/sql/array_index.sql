-- Second word of the outlet type.
SELECT Item_Identifier, Outlet_Identifier, string_split(Outlet_Type, ' ')[2] AS second_word FROM outlet_products
