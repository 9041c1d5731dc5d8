-- Item_Weight renamed Item_Wt.
SELECT Item_Identifier, Item_Weight AS Item_Wt, Item_Fat_Content, Item_Visibility, Item_Type, Item_MRP, Outlet_Identifier, Outlet_Establishment_Year, Outlet_Size, Outlet_Location_Type, Outlet_Type, Item_Outlet_Sales FROM outlet_products
