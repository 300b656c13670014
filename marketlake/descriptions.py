"""What the silver tables and their columns hold, as the catalog shows it."""

# Descriptions by table and column.
TABLES = {
    "customers": "Dataset containing information of e-commerce customers.",
    "geolocation": "Dataset containing information about the geolocation for e-commerce customers and sellers.",
    "order_items": "Dataset containing the items purchased within each order.",
    "order_payments": "Dataset containing information about payment features of an order.",
    "order_reviews": "Dataset containing reviews for orders.",
    "shop_orders": "Dataset that holds information about orders.",
    "products": "Dataset that holds information about products.",
    "sellers": "Dataset that holds information about sellers.",
}
COLUMNS = {
    "customers": {
        "customer_id": "Key to the orders dataset. Each order has a unique customer_id.",
        "customer_unique_id": "Unique identifier of a customer.",
        "customer_zip_code_prefix": "First five digits of customer zip code.",
        "customer_city": "Customer city name.",
        "customer_state": "Customer state.",
    },
    "geolocation": {
        "geolocation_zip_code_prefix": "First 5 digits of zip code",
        "geolocation_lat": "Latitude",
        "geolocation_lng": "Longitude",
        "geolocation_city": "City name",
        "geolocation_state": "State",
        "geolocation_zip_code_prefix_1": "First digit of zip code",
        "geolocation_zip_code_prefix_2": "First 2 digits of zip code",
        "geolocation_zip_code_prefix_3": "First 3 digits of zip code",
        "geolocation_zip_code_prefix_4": "First 4 digits of zip code",
    },
    "order_items": {
        "order_id": "order unique identifier",
        "order_item_qty": "sequential number identifying number of items included in the same order.",
        "product_id": "product unique identifier",
        "seller_id": "seller unique identifier",
        "shipping_limit_date": "Shows the seller shipping limit date for handling the order over to the logistic partner.",
        "price": "item price",
        "freight_value": "item freight value item (if an order has more than one item the freight value is splitted between items)",
        "order_item_id": "order item unique identifier (row identifier)",
    },
    "order_payments": {
        "order_id": "unique identifier of an order",
        "payment_sequential": "a customer may pay an order with more than one payment method. If he does so, a sequence will be created",
        "payment_type": "method of payment chosen by the customer",
        "payment_installments": "number of installments chosen by the customer",
        "payment_value": "transaction value",
    },
    "order_reviews": {
        "review_id": "unique review identifier",
        "order_id": "unique order identifier",
        "review_score": "Score ranging from 1 to 5 given by the customer on a satisfaction survey.",
        "review_comment_title": "Comment title from the review left by the customer, in Portuguese",
        "review_comment_message": "Comment message from the review left by the customer, in Portuguese",
        "review_creation_date": "Shows the date in which the satisfaction survey was sent to the customer",
        "review_answer_timestamp": "Shows satisfaction survey answer timestamp",
    },
    "shop_orders": {
        "order_id": "unique identifier of the order",
        "customer_id": "key to the customer dataset. Each order has a unique customer_id",
        "order_status": "Reference to the order status (delivered, shipped, etc)",
        "order_purchase_timestamp": "Shows the purchase timestamp for the order",
        "order_approved_at": "Shows the payment approval timestamp",
        "order_delivered_carrier_date": "Shows the order posting timestamp. When it was handled to the logistic partner",
        "order_delivered_customer_date": "Shows the actual order delivery date to the customer",
        "order_estimated_delivery_date": "Shows the estimated delivery date that was informed to customer at the purchase moment",
    },
    "products": {
        "product_id": "unique product identifier",
        "product_category_name": "root category of product, in Portuguese",
        "product_name_length": "number of characters extracted from the product name",
        "product_description_length": "number of characters extracted from the product description",
        "product_photos_qty": "number of product published photos",
        "product_weight_g": "product weight measured in grams",
        "product_length_cm": "product length measured in centimeters",
        "product_height_cm": "product height measured in centimeters",
        "product_width_cm": "product width measured in centimeters",
    },
    "sellers": {
        "seller_id": "seller unique identifier",
        "seller_zip_code_prefix": "first 5 digits of seller zip code",
        "seller_city": "seller city name",
        "seller_state": "seller state",
    },
}
