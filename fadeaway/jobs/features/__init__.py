"""Jobs that compute the features and labels of the player-season panel."""
