SELECT DISTINCT strain FROM retail
