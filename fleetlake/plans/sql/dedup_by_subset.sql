-- One row per item type, least item id then outlet id.
SELECT Item_Identifier, Item_Weight, Item_Fat_Content, Item_Visibility, Item_Type, Item_MRP, Outlet_Identifier, Outlet_Establishment_Year, Outlet_Size, Outlet_Location_Type, Outlet_Type, Item_Outlet_Sales FROM outlet_products QUALIFY row_number() OVER (PARTITION BY Item_Type ORDER BY Item_Identifier, Outlet_Identifier, Item_Weight ASC NULLS FIRST, Item_Fat_Content ASC NULLS FIRST, Item_Visibility ASC NULLS FIRST, Item_MRP ASC NULLS FIRST, Outlet_Establishment_Year ASC NULLS FIRST, Outlet_Size ASC NULLS FIRST, Outlet_Location_Type ASC NULLS FIRST, Outlet_Type ASC NULLS FIRST, Item_Outlet_Sales ASC NULLS FIRST) = 1
