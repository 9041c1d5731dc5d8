-- Meat and price band label, first match wins.
SELECT Item_Identifier, Item_Weight, Item_Fat_Content, Item_Visibility, Item_Type, Item_MRP, Outlet_Identifier, Outlet_Establishment_Year, Outlet_Size, Outlet_Location_Type, Outlet_Type, Item_Outlet_Sales, CASE WHEN Item_Type <> 'Meat' AND Item_MRP < 100.0 THEN 'Veg_Inexpensive' WHEN Item_Type <> 'Meat' AND Item_MRP >= 100.0 THEN 'Veg_Expensive' ELSE 'Non_Veg' END AS veg_exp_flag FROM outlet_products
