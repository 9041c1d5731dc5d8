-- Positions by weight descending, then visibility ascending.
SELECT CAST(row_number() OVER (ORDER BY w DESC NULLS LAST, Item_Visibility ASC NULLS FIRST, Item_Identifier, Outlet_Identifier) AS INTEGER) AS pos, Item_Identifier, Outlet_Identifier, w AS Item_Weight, Item_Visibility FROM (SELECT *, CASE WHEN regexp_full_match(Item_Weight, '[ \t]*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)[ \t]*') THEN TRY_CAST(trim(Item_Weight) AS DOUBLE) END AS w FROM outlet_products)
