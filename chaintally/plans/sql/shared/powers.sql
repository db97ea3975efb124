SELECT * FROM power_changes QUALIFY place = max(place) OVER (PARTITION BY delegate_address)
