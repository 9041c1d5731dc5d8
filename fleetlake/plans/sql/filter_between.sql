-- Weight between 9 and 10 inclusive.
SELECT Item_Identifier, Item_Weight, Item_Fat_Content, Item_Visibility, Item_Type, Item_MRP, Outlet_Identifier, Outlet_Establishment_Year, Outlet_Size, Outlet_Location_Type, Outlet_Type, Item_Outlet_Sales FROM outlet_products WHERE (CASE WHEN regexp_full_match(Item_Weight, '[ \t]*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)[ \t]*') THEN TRY_CAST(trim(Item_Weight) AS DOUBLE) END) BETWEEN 9.0 AND 10.0
