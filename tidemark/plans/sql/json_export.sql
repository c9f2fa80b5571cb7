-- The export reads back as the profile table itself.
SELECT * FROM player_profile
