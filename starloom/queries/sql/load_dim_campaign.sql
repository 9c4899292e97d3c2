SELECT campaign_id, campaign_name, campaign_description, points AS discount FROM stored_campaigns
