-- Global dense rank by item id descending.
SELECT Item_Identifier, Item_Weight, Item_Fat_Content, Item_Visibility, Item_Type, Item_MRP, Outlet_Identifier, Outlet_Establishment_Year, Outlet_Size, Outlet_Location_Type, Outlet_Type, Item_Outlet_Sales, CAST(dense_rank() OVER (ORDER BY Item_Identifier DESC NULLS LAST) AS INTEGER) AS item_dense_rank FROM outlet_products
