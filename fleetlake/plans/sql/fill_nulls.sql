-- NULL text becomes NotAvailable.
SELECT coalesce(Item_Identifier, 'NotAvailable') AS Item_Identifier, coalesce(Item_Weight, 'NotAvailable') AS Item_Weight, coalesce(Item_Fat_Content, 'NotAvailable') AS Item_Fat_Content, Item_Visibility, coalesce(Item_Type, 'NotAvailable') AS Item_Type, Item_MRP, coalesce(Outlet_Identifier, 'NotAvailable') AS Outlet_Identifier, Outlet_Establishment_Year, coalesce(Outlet_Size, 'NotAvailable') AS Outlet_Size, coalesce(Outlet_Location_Type, 'NotAvailable') AS Outlet_Location_Type, coalesce(Outlet_Type, 'NotAvailable') AS Outlet_Type, Item_Outlet_Sales FROM outlet_products
