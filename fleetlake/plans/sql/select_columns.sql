-- Retail rows projected to id, weight text and fat label.
SELECT Item_Identifier, Item_Weight, Item_Fat_Content FROM outlet_products
