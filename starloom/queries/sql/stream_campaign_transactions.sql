SELECT * FROM stored_offers
