-- List price squared.
SELECT Item_Identifier, Outlet_Identifier, Item_MRP, Item_MRP * Item_MRP AS mrp_squared FROM outlet_products
