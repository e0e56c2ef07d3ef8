-- Each user's row with the earliest signup.
SELECT DISTINCT ON (user_id)
    user_id,
    signup_date,
    if(contains(channel, chr(13)), trim(replace(channel, chr(13), ''), ' '), channel) AS signup_channel
FROM shop_users
ORDER BY user_id, signup_date NULLS LAST, signup_channel NULLS LAST
