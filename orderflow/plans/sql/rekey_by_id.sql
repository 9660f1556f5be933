-- Every row with its key replaced by the order id.
SELECT channel, id AS key, id, amount, orderDate, trackings, payments FROM order_docs
