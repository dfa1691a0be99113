SELECT * FROM referee_profile_pages SEMI JOIN busiest_referee USING (nombre_canonico)
