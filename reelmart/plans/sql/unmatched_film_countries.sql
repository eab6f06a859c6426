SELECT
    place AS country,
    count(*) FILTER (places[1] = place) AS as_main,
    count(*) FILTER (list_contains(places[2:], place)) AS as_other
FROM (SELECT places, unnest(list_distinct(places)) AS place FROM respelt_films)
ANTI JOIN gdp_long ON place = country_name
GROUP BY place
