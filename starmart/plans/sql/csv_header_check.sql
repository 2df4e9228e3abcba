-- Per delivered file: byte-order mark, expected header, number of data records.
SELECT file_name,
       COALESCE(bool_or(record_no = 0 AND starts_with(record, chr(65279))), false) AS has_bom,
       COALESCE(bool_or(record_no = 0 AND
                regexp_replace(regexp_replace(record, '\r$', ''), '^' || chr(65279), '') = 'id,customer_first_name,customer_last_name,customer_age,customer_email,customer_country,customer_postal_code,customer_pet_type,customer_pet_name,customer_pet_breed,seller_first_name,seller_last_name,seller_email,seller_country,seller_postal_code,product_name,product_category,product_price,product_quantity,sale_date,sale_customer_id,sale_seller_id,sale_product_id,sale_quantity,sale_total_price,store_name,store_location,store_city,store_state,store_country,store_phone,store_email,pet_category,product_weight,product_color,product_size,product_brand,product_material,product_description,product_rating,product_reviews,product_release_date,product_expiry_date,supplier_name,supplier_contact,supplier_email,supplier_phone,supplier_address,supplier_city,supplier_country'),
                false) AS header_ok,
       CAST(COUNT(*) FILTER (WHERE record_no > 0) AS BIGINT) AS data_records
FROM sales_csv GROUP BY file_name
