-- Weight times list price.
SELECT Item_Identifier, Outlet_Identifier, (CASE WHEN regexp_full_match(Item_Weight, '[ \t]*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)[ \t]*') THEN TRY_CAST(trim(Item_Weight) AS DOUBLE) END) * Item_MRP AS value FROM outlet_products
