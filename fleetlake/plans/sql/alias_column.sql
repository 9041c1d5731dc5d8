-- The item id under the name ItemID.
SELECT Item_Identifier AS ItemID FROM outlet_products
