-- Raw product measures as numbers; anything but a plain decimal stays null.
SELECT
    product_id,
    CASE WHEN regexp_full_match(trim(product_name_lenght, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(product_name_lenght, ' ') AS DOUBLE) END AS product_name_lenght,
    CASE WHEN regexp_full_match(trim(product_description_lenght, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(product_description_lenght, ' ') AS DOUBLE) END AS product_description_lenght,
    CASE WHEN regexp_full_match(trim(product_photos_qty, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(product_photos_qty, ' ') AS DOUBLE) END AS product_photos_qty,
    CASE WHEN regexp_full_match(trim(product_weight_g, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(product_weight_g, ' ') AS DOUBLE) END AS product_weight_g,
    CASE WHEN regexp_full_match(trim(product_length_cm, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(product_length_cm, ' ') AS DOUBLE) END AS product_length_cm,
    CASE WHEN regexp_full_match(trim(product_height_cm, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(product_height_cm, ' ') AS DOUBLE) END AS product_height_cm,
    CASE WHEN regexp_full_match(trim(product_width_cm, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(product_width_cm, ' ') AS DOUBLE) END AS product_width_cm
FROM products
