-- The event rows of the five funnel stages, with the stage's position.
SELECT
    *,
    list_position(['visit', 'product_view', 'add_to_cart', 'checkout_start', 'purchase'], event_type) AS step
FROM clean_events
WHERE step IS NOT NULL
