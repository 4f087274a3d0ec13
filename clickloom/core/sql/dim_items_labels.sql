-- uses: dim_items
select item_key, product_item_id,
    nullif(clean(item_name_latest), '') as item_name_norm,
    nullif(clean(item_brand_latest), '') as item_brand_norm,
    nullif(clean(item_variant_latest), '') as item_variant_norm,
    nullif(concat_ws(' > ', item_category, item_category2, item_category3, item_category4, item_category5), '')
        as category_path,
    coalesce(item_category5, item_category4, item_category3, item_category2, item_category) as category_leaf
from dim_items
