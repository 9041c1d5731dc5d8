-- Regular to Reg, then Low Fat to LF, every occurrence.
SELECT Item_Identifier, Item_Weight, regexp_replace(regexp_replace(Item_Fat_Content, 'Regular', 'Reg', 'g'), 'Low Fat', 'LF', 'g') AS Item_Fat_Content, Item_Visibility, Item_Type, Item_MRP, Outlet_Identifier, Outlet_Establishment_Year, Outlet_Size, Outlet_Location_Type, Outlet_Type, Item_Outlet_Sales FROM outlet_products
