"""The default labelled URL table: wording that is typical of unwanted and of ordinary sites.

The hosts are made up; only their words matter. Both
kinds have the same mix of subdomains and of language paths, so that neither tells them apart.
"""

LABELLED_URLS = """
block https://cheap-pills-online.example/en/144
block https://blog.pills-pharmacy.example/de/281
block https://m.discount-pills.example/order/12
block https://best-cheap-meds.example/en/555
block https://www.rx-pharma-store.example/fr/692
block https://cheap-viagra.example/en/4
block https://blog.cheap-cialis-shop.example/es/66
block https://m.weight-loss-pills.example/en/203
block https://free-bets-today.example/football
block https://www.sports-bets.example/en/477
block https://bets-and-odds.example/de/614
block https://blog.free-casino-bets.example/bonus
block https://m.online-casino-bonus.example/en/888
block https://casino-royal-slots.example/fr/125
block https://www.slots-jackpot.example/spin/win
block https://poker-bonus.example/en/399
block https://blog.mega-betting.example/es/536
block https://m.lucky-casino.example/en/77
block https://adult-x-videos.example/en/810
block https://www.adult-x.example/de/47
block https://adult-chat.example/live
block https://blog.xxx-adult-cams.example/en/321
block https://m.hot-porn-tube.example/fr/458
block https://free-porn-x.example/latest
block https://www.sexy-cams.example/en/732
block https://adult-dating-x.example/es/869
block https://blog.spam-farm.example/article/1
block https://m.spam-links.example/en/243
block https://link-farm-seo.example/en/380
block https://www.content-farm.example/de/98
block https://seo-spam-network.example/en/654
block https://blog.buy-backlinks.example/fr/791
block https://m.article-spinner-farm.example/post/3
block https://free-download-crack.example/en/165
block https://www.warez-crack-serial.example/es/302
block https://torrent-free-movies.example/stream
block https://blog.malware-toolbar.example/en/576
block https://m.phishing-login.example/en/713
block https://account-verify-login.example/secure
block https://www.fast-payday-loans.example/de/87
block https://cheap-loans-now.example/en/224
block https://blog.get-rich-quick.example/crypto
block https://m.crypto-doubler.example/fr/498
block https://free-gift-cards.example/en/635
block https://www.win-free-prizes.example/claim/now
block https://replica-watches-cheap.example/es/9
block https://blog.fake-diplomas.example/en/146
block https://m.essay-writing-cheap.example/order
block https://ads-tracker.example/en/31
block https://www.ad-click-track.example/banner
block https://track-ads-pixel.example/de/205
block https://blog.adult-x.example/en/64
block https://m.adult-x-club.example/fr/371
allow https://city-library.example/catalogue/12
allow https://blog.gardening.example/en/spring
allow https://m.news.morning-post.example/world/2021
allow https://university.example/physics/course
allow https://www.docs.software.example/manual/install
allow https://travel.mountains.example/de/41
allow https://blog.weather.example/forecast/today
allow https://m.recipes.kitchen.example/soup/7
allow https://history.museum.example/fr/exhibits
allow https://www.railway.example/timetable
allow https://forum.woodworking.example/thread/88
allow https://blog.science.journal.example/articles/5
allow https://m.hospital.example/patients/visit
allow https://school.district.example/calendar
allow https://www.astronomy.example/en/150.html
allow https://music.orchestra.example/season
allow https://blog.theatre.example/program
allow https://m.there.example/en/231
allow https://other.example/de/10
allow https://www.nation.example/es/319
allow https://station.example/en/847
allow https://blog.than.example/fr/603
allow https://m.thing.example/en/77.html
allow https://therein.example/en/12
allow https://www.within.example/de/9
allow https://another.example/en/54
allow https://blog.lighthouse.example/en/3
allow https://m.theory.example/fr/510
allow https://three.example/en/923
allow https://www.northern.example/es/245
allow https://mention.example/en/633
allow https://blog.earth.example/en/428
allow https://m.health.example/en/25
allow https://father.example/en/685
allow https://www.weather.example/en/270
allow https://thread.example/de/180
allow https://blog.notebook.example/en/760.html
allow https://m.tradition.example/de/49
allow https://handbook.example/en/992
allow https://www.wheat.example/fr/408
allow https://river.example/en/328
allow https://blog.forest.example/de/448
allow https://m.harbour.example/en/526
allow https://village.example/es/978
allow https://www.teacher.example/en/817
allow https://parliament.example/acts/2019
allow https://blog.court.example/decisions/8
allow https://m.encyclopedia.example/wiki/river
allow https://dictionary.example/word/house
allow https://www.maps.example/city/north
allow https://farmers-market.example/stalls
allow https://blog.open-data.example/tables/11
allow https://m.running-club.example/events
allow https://photography.example/gallery/4
"""
