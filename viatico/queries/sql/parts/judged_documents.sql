-- Over a relation `documents` with the columns coleccion, doc and is_price.
SELECT *,
    CASE
        WHEN json_type(j) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
        WHEN json_type(j, country_member) <> 'VARCHAR' THEN 'bad_country'
        WHEN is_price THEN CASE WHEN pais = '' THEN 'blank_country' END
        WHEN json_type(j, '/costos_diarios_estimados_en_dólares') <> 'OBJECT' THEN 'bad_costs'
        WHEN json_type(costs, '/hospedaje') <> 'OBJECT' OR json_type(costs, '/comida') <> 'OBJECT'
            OR json_type(costs, '/transporte') <> 'OBJECT' OR json_type(costs, '/entretenimiento') <> 'OBJECT'
            THEN 'bad_category'
    END AS reason
FROM (
    SELECT *,
        if(json_exists(j, '/país'), '/país', '/pais') AS country_member,
        trim(coalesce(j ->> country_member, ''), ${white_space}) AS pais,
        j -> '/costos_diarios_estimados_en_dólares' AS costs
    FROM (SELECT *, CASE WHEN json_valid(doc) THEN doc END AS j FROM documents)
)
