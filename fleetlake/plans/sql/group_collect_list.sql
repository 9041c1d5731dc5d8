-- Sorted outlets per item, repeats kept.
SELECT Item_Identifier, list_sort(list(Outlet_Identifier)) AS outlets FROM outlet_products GROUP BY Item_Identifier
