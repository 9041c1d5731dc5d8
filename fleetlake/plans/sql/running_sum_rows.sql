-- Running price total row by row in a total order.
SELECT Item_Identifier, Item_Weight, Item_Fat_Content, Item_Visibility, Item_Type, Item_MRP, Outlet_Identifier, Outlet_Establishment_Year, Outlet_Size, Outlet_Location_Type, Outlet_Type, Item_Outlet_Sales, CAST(SUM(CAST(Item_MRP AS DECIMAL(38,6))) OVER (ORDER BY Item_Type ASC NULLS FIRST, Item_Identifier ASC NULLS FIRST, Outlet_Identifier ASC NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS cumsum FROM outlet_products
