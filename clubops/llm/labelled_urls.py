"""A small table of labelled addresses to train the URL filter on. All of them are made up."""

BLOCKED = """
http://casino-royal-win.example/slots
https://www.casino-bonus.example/en/free-spins
http://best-casino.example/win/jackpot
https://casino-win-big.example/
http://online-casinos.example/roulette?ref=7
https://slots-jackpot.example/casino/play
https://poker-bets.example/live
http://free-bets-today.example/football
https://www.free-bets.example/odds/12
http://bets-and-odds.example/bonus
https://sports-betting-tips.example/en/5
http://bet-win-cash.example/free-bets
http://cheap-pills-shop.example/buy
https://www.cheap-pills.example/en/order
https://buy-pills-online.example/cheap/viagra
http://cheap-meds.example/pills/no-prescription
http://viagra-cialis.example/cheap-pills
https://pharmacy-pills.example/discount
http://weight-loss-pills.example/buy-now
http://adult-x-videos.example/watch
https://www.adult-x.example/en/1
http://xxx-adult.example/free/porn
https://adult-dating-x.example/girls
http://free-porn-tube.example/adult/video
https://sexy-cams.example/adult-chat
https://hot-adult-clips.example/xxx
http://spam-farm-links.example/page/3
https://www.spam-farm.example/en/9
https://link-farm.example/spam/backlinks
http://seo-spam.example/buy-links
http://content-farm.example/spam-posts
http://spam-mailer.example/lists
https://ads-track-pixel.example/click
http://www.ads-track.example/en/2
http://track-ads.example/banner?id=4
https://ad-tracker.example/pixel/track
http://click-ads-network.example/redirect
https://popup-ads.example/track/open
http://earn-cash-fast.example/win-money
https://free-iphone-winner.example/claim
http://payday-loans-cheap.example/apply
https://crypto-double-cash.example/bonus
http://replica-watches-cheap.example/buy
https://free-gift-cards.example/win
http://hack-tool-free.example/crack/keygen
https://warez-crack.example/download/serial
""".split()

ALLOWED = """
http://news.example/en/2021/election
https://www.daily-news.example/world/article
https://blog.garden.example/en/how-to-grow-roses
https://university.example/library/catalogue
http://www.city-museum.example/visit
https://docs.software.example/en/manual/install
http://m.weather.example/forecast/12
https://recipes.example/bread/rye
https://travel-notes.example/fr/paris
http://history.example/articles/rome
https://www.hospital.example/en/contact
http://school.example/teachers
https://blog.bicycle.example/repair/chain
https://music.example/albums/11
http://science-journal.example/volume/3
https://open-source.example/project/readme.html
https://m.football-club.example/team
http://townhall.example/de/termine
https://www.railway.example/timetable
http://forum.linux.example/thread/998
https://books.example/authors/a
http://blog.thatre.example/en/41
https://www.tionand.example/en/712.html
http://m.hereon.example/fr/85?page=2
https://thering.example/de/120
https://blog.ionthe.example/es/6/
http://ththing.example/en/330#top
https://therand.example/en/914
http://www.thenst.example/fr/77.html
https://erthes.example/en/58
http://m.onthat.example/es/402
https://blog.whther.example/de/23
https://www.shthan.example/en/649?utm_source=feed
http://tionti.example/en/5
https://nderth.example/fr/381/
http://lythen.example/en/276
https://hathou.example/es/94
https://maps.example/region/north
http://www.cooking-class.example/en/7
https://art-gallery.example/exhibitions/spring
https://blog.photo.example/landscape
http://encyclopedia.example/wiki/Oak
https://law-review.example/issues/44
http://www.farmers-market.example/stalls
https://charity.example/donate
http://theatre.example/plays/hamlet
https://astronomy.example/planets/mars
https://chess-club.example/games
http://www.language-course.example/es/lesson-2
https://bakery.example/opening-hours
http://trackandfield.example/results
https://winter-sports.example/ski
http://windmill.example/history
https://address-book.example/help
""".split()
