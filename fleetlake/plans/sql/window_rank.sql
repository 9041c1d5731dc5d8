-- Global rank by item id.
SELECT Item_Identifier, Item_Weight, Item_Fat_Content, Item_Visibility, Item_Type, Item_MRP, Outlet_Identifier, Outlet_Establishment_Year, Outlet_Size, Outlet_Location_Type, Outlet_Type, Item_Outlet_Sales, CAST(rank() OVER (ORDER BY Item_Identifier ASC NULLS FIRST) AS INTEGER) AS item_rank FROM outlet_products
