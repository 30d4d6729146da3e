-- uses: team_win_rates
SELECT * FROM team_win_rates
