-- Unknown outlet size in tiers 1 and 2.
SELECT Item_Identifier, Item_Weight, Item_Fat_Content, Item_Visibility, Item_Type, Item_MRP, Outlet_Identifier, Outlet_Establishment_Year, Outlet_Size, Outlet_Location_Type, Outlet_Type, Item_Outlet_Sales FROM outlet_products WHERE Outlet_Size IS NULL AND Outlet_Location_Type IN ('Tier 1', 'Tier 2')
