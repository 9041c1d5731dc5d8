-- Running price total over item types, ties sharing one total.
SELECT Item_Identifier, Item_Weight, Item_Fat_Content, Item_Visibility, Item_Type, Item_MRP, Outlet_Identifier, Outlet_Establishment_Year, Outlet_Size, Outlet_Location_Type, Outlet_Type, Item_Outlet_Sales, CAST(SUM(CAST(Item_MRP AS DECIMAL(38,6))) OVER (ORDER BY Item_Type ASC NULLS FIRST) AS DOUBLE) AS cumsum FROM outlet_products
