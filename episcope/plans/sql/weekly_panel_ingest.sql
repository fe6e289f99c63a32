WITH {panel}
SELECT disease, state, date, year, week, suspected, confirmed, deaths, cfr, is_outbreak FROM panel
