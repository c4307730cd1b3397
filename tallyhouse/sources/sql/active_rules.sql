SELECT *, coalesce(effective_to, 'infinity') AS ends FROM commerce_rules WHERE is_active
