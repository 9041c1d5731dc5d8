-- Global row number by item id, then outlet id.
SELECT Item_Identifier, Item_Weight, Item_Fat_Content, Item_Visibility, Item_Type, Item_MRP, Outlet_Identifier, Outlet_Establishment_Year, Outlet_Size, Outlet_Location_Type, Outlet_Type, Item_Outlet_Sales, CAST(row_number() OVER (ORDER BY Item_Identifier ASC NULLS FIRST, Outlet_Identifier ASC NULLS FIRST) AS INTEGER) AS row_num FROM outlet_products
