WITH queued AS (
    SELECT entity_key, customer_id, event_id, reason, event_time::TIMESTAMP + INTERVAL 7 HOUR AS local_time,
           (email_opt_in AND regexp_full_match(email, '[^@ ]+@[^@ ]+')) IS true AS by_email,
           (regexp_full_match(phone, '\+?\d{8,15}') AND (sms_opt_in OR reason = 'urgent' AND NOT by_email)) IS true
               AS by_sms,
           (push_opt_in AND hour(local_time) >= 8 AND hour(local_time) < 22) IS true AS awake
    FROM {{first_service_events}} e LEFT JOIN (SELECT * FROM shoppers WHERE deleted_at IS NULL) USING (customer_id)
    WHERE topic = 'message' AND e.status = 'queued'
)
SELECT entity_key, by_email, by_sms,
       awake AND (reason IS DISTINCT FROM 'marketing' OR row_number() OVER (
           PARTITION BY customer_id, local_time::DATE, reason, awake ORDER BY local_time, event_id) <= 3) AS by_push
FROM queued
