WITH RECURSIVE uses AS (
    SELECT user_id, 'device' AS kind, device_address AS shared FROM user_data
    UNION SELECT user_id, 'card', credit_card_number FROM user_credit_card
), links AS (
    SELECT a.user_id, b.user_id AS other
    FROM uses AS a JOIN uses AS b USING (kind, shared)
    WHERE shared <> '' AND b.user_id IN (SELECT user_id FROM last_users)
), reach (origin, user_id) AS (
    SELECT user_id, user_id FROM last_users
    UNION SELECT origin, other FROM reach JOIN links USING (user_id)
)
SELECT origin AS user_id, min(reach.user_id) AS group_id, count(*) AS group_size
FROM reach GROUP BY origin
