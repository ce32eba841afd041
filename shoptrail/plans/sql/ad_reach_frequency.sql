SELECT adid, sum(clicked)::BIGINT AS click_count, count(*) AS users,
    count(*) FILTER (clicked = 1) AS users_once,
    count(*) FILTER (clicked BETWEEN 2 AND 4) AS users_2_to_4,
    count(*) FILTER (clicked BETWEEN 5 AND 9) AS users_5_to_9,
    count(*) FILTER (clicked >= 10) AS users_10_plus,
    max(clicked) / sum(clicked) AS top_user_share
FROM (SELECT adid, userid, count(*) AS clicked FROM clicks GROUP BY ALL)
GROUP BY ALL
