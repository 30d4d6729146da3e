-- uses: latest_team
SELECT * FROM latest_team
