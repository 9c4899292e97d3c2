SELECT user_id, last_users.name, created.moment AS creation_date, street, state, city, country,
    born.day AS birthdate, gender, device_address, user_type, job_title, job_level,
    credit_card_number, issuing_bank
FROM last_users
LEFT JOIN last_cards USING (user_id)
LEFT JOIN last_jobs USING (user_id)
LEFT JOIN moments AS created ON created.raw = last_users.creation_date
LEFT JOIN moments AS born ON born.raw = last_users.birthdate
