-- Soft drinks lighter than 10.
SELECT Item_Identifier, Item_Weight, Item_Fat_Content, Item_Visibility, Item_Type, Item_MRP, Outlet_Identifier, Outlet_Establishment_Year, Outlet_Size, Outlet_Location_Type, Outlet_Type, Item_Outlet_Sales FROM outlet_products WHERE Item_Type = 'Soft Drinks' AND (CASE WHEN regexp_full_match(Item_Weight, '[ \t]*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)[ \t]*') THEN TRY_CAST(trim(Item_Weight) AS DOUBLE) END) < 10.0
