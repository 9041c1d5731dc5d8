-- Numeric weight, one spelling per fat label, repeats removed.
SELECT DISTINCT Item_Identifier, CASE WHEN regexp_full_match(Item_Weight, '[ \t]*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)[ \t]*') THEN TRY_CAST(trim(Item_Weight) AS DOUBLE) END AS Item_Weight, CASE lower(trim(Item_Fat_Content)) WHEN 'low fat' THEN 'Low Fat' WHEN 'lf' THEN 'Low Fat' WHEN 'regular' THEN 'Regular' WHEN 'reg' THEN 'Regular' ELSE Item_Fat_Content END AS Item_Fat_Content, Item_Visibility, Item_Type, Item_MRP, Outlet_Identifier, Outlet_Establishment_Year, Outlet_Size, Outlet_Location_Type, Outlet_Type, Item_Outlet_Sales FROM outlet_products
