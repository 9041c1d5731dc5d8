-- Rows not NULL in every column.
SELECT Item_Identifier, Item_Weight, Item_Fat_Content, Item_Visibility, Item_Type, Item_MRP, Outlet_Identifier, Outlet_Establishment_Year, Outlet_Size, Outlet_Location_Type, Outlet_Type, Item_Outlet_Sales FROM outlet_products WHERE NOT (Item_Identifier IS NULL AND Item_Weight IS NULL AND Item_Fat_Content IS NULL AND Item_Visibility IS NULL AND Item_Type IS NULL AND Item_MRP IS NULL AND Outlet_Identifier IS NULL AND Outlet_Establishment_Year IS NULL AND Outlet_Size IS NULL AND Outlet_Location_Type IS NULL AND Outlet_Type IS NULL AND Item_Outlet_Sales IS NULL)
