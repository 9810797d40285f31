WITH @listings_cte
SELECT property_id, property_type,
       CAST(coalesce(contains(lower(additionalRoom), 'study room'), false) AS INTEGER) AS study_room,
       CAST(coalesce(contains(lower(additionalRoom), 'servant room'), false) AS INTEGER) AS servant_room,
       CAST(coalesce(contains(lower(additionalRoom), 'store room'), false) AS INTEGER) AS store_room,
       CAST(coalesce(contains(lower(additionalRoom), 'pooja room'), false) AS INTEGER) AS pooja_room,
       CAST(coalesce(contains(lower(additionalRoom), 'others'), false) AS INTEGER) AS others
FROM listings
